"""Generate the one-page Markdown business report. All metrics are computed from the data, so it is reproducible.

Spark aggregates the views to a small, fixed number of rows, which are rendered through templates.
The report length is therefore bounded regardless of data volume.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from orderloom.analytics import sales, trends
from orderloom.functions.money import null_to_zero
from orderloom.operators.frames import create_local_dataframe
from orderloom.plans import catalog
from orderloom.reporting import figures
from orderloom.reporting.markdown import CELL_SEPARATOR, header_lines
from orderloom.schema import INT, TEXT, struct_of
from orderloom.session import run_concurrently
from orderloom.sources import files
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse

REPORT_LINES = struct_of(line_no=INT, line=TEXT)

MAX_WORDS = 600
DAYS_SHOWN = 7
# Placeholder for a value that would push the report over the word limit. Values are never truncated.
SEE_DATA = "(see data)"

# Delimits each data value so it can be replaced once the total word count is known.
_VALUE_MARKER = "\x1f"
_MARKED_VALUE = re.compile(f"{_VALUE_MARKER}[^{_VALUE_MARKER}]*{_VALUE_MARKER}")


@dataclass(frozen=True)
class Finding:
    """The number of rows flagged by a check, with their minimum and maximum keys."""

    count: int
    first: object
    last: object

    @property
    def examples(self) -> str:
        return " and ".join(
            _format_label(key) for key in dict.fromkeys((self.first, self.last))
        )


@dataclass(frozen=True)
class ReportFacts:
    """The metrics and findings needed to render the report."""

    headline: Row
    best_day: Row | None
    last_weeks: Row
    recent_days: list[Row]
    top_customers: list[Row]
    top_skus: list[Row]
    customer_share: float | None
    sku_share: float | None
    duplicate_emails: Finding
    orphaned_orders: Finding
    invalid_lines: Finding
    unknown_statuses: Finding
    missing_emails: Finding
    silent_days: Finding
    worthless_skus: Finding


def report_path(warehouse: Warehouse) -> str:
    """Return the default report path for a warehouse."""
    return f"{warehouse.location}/report.md"


def write_report(
    warehouse: Warehouse,
    path: str | None = None,
    days: int = DAYS_SHOWN,
    top_n: int = sales.TOP_N,
) -> DataFrame:
    """Write the report to a single Markdown file and return its lines.

    Its tables show the latest ``days`` trading days and the ``top_n`` customers and SKUs.
    """
    text = compose_report(gather_facts(warehouse, days, top_n))
    files.write_text(warehouse.spark, path or report_path(warehouse), text)
    lines = [
        {"line_no": line_no, "line": line}
        for line_no, line in enumerate(text.splitlines(), 1)
    ]
    return create_local_dataframe(warehouse.spark, lines, REPORT_LINES)


def gather_facts(
    warehouse: Warehouse, days: int = DAYS_SHOWN, top_n: int = sales.TOP_N
) -> ReportFacts:
    """Collect the report's metrics and findings from the views and tables.

    Daily, customer and SKU totals are materialized once. No table is scanned more than three times.
    """
    views = {
        view: warehouse.read(view.name)
        for view in (catalog.DAILY_METRICS, *catalog.QUALITY_VIEWS)
    }
    customers, orders, order_items = warehouse.tables()
    totals = (
        views[catalog.DAILY_METRICS],
        _customer_totals(customers, orders),
        sales.sku_sales(order_items),
    )
    daily_df, spend_df, sku_df = run_concurrently(
        warehouse.spark, [partial(materialize, df, "totals") for df in totals]
    )
    matched_df = spend_df.filter("known")
    orphaned_df = spend_df.filter(col("known").isNull())
    metric_queries = {
        "headline": figures.headline(daily_df),
        "best_day": daily_df.orderBy(desc("total_revenue"), "date").limit(1),
        "last_weeks": figures.last_two_weeks(daily_df),
        "recent_days": daily_df.orderBy(desc("date")).limit(days),
        "top_customers": matched_df.orderBy(
            desc("lifetime_spend"), "customer_id"
        ).limit(top_n),
        "top_skus": sku_df.orderBy(desc("total_revenue"), "sku").limit(top_n),
        "customer_share": figures.top_share(matched_df, "lifetime_spend", 2),
        "sku_share": figures.top_share(sku_df, "total_revenue", 1),
    }
    finding_queries = {
        "duplicate_emails": _summarise_findings(
            views[catalog.DUPLICATE_CUSTOMERS], "normalised_email"
        ),
        "orphaned_orders": orphaned_df.agg(
            null_to_zero(F.sum("orders")), F.min("first_order"), F.max("last_order")
        ),
        "invalid_lines": _summarise_findings(
            views[catalog.INVALID_ORDER_ITEMS], "order_id"
        ),
        "unknown_statuses": _summarise_findings(
            views[catalog.INVALID_ORDER_STATUS], "order_id"
        ),
        "missing_emails": _summarise_findings(
            figures.customers_missing_email(customers), "customer_id"
        ),
        "silent_days": _summarise_findings(trends.daily_anomalies(daily_df), "date"),
        "worthless_skus": _summarise_findings(
            sku_df.filter(col("total_revenue") == 0), "sku"
        ),
    }
    queries = metric_queries | finding_queries
    results = dict(
        zip(
            queries,
            run_concurrently(
                warehouse.spark, [query.collect for query in queries.values()]
            ),
        )
    )
    return ReportFacts(
        headline=results["headline"][0],
        best_day=next(iter(results["best_day"]), None),
        last_weeks=results["last_weeks"][0],
        recent_days=results["recent_days"][::-1],
        top_customers=results["top_customers"],
        top_skus=results["top_skus"],
        customer_share=results["customer_share"][0].share,
        sku_share=results["sku_share"][0].share,
        **{name: Finding(*results[name][0]) for name in finding_queries},
    )


def compose_report(facts: ReportFacts) -> str:
    """Render the report as Markdown, in fewer than 600 words with the default table sizes.

    Names and codes are shown in full. If the report is too long, the values with the most words are
    replaced with :data:`SEE_DATA`.
    """
    blocks = [
        "# Orders and Data Quality Report",
        "## Executive Summary",
        _render_summary(facts),
        "## Key Metrics",
        *_render_key_metrics(facts),
        "## Data Quality Findings",
        *_render_quality_findings(facts),
        "## Notable Observations",
        "\n".join(f"- {observation}" for observation in _render_observations(facts))
        or "Nothing stands out.",
        "The data document lists all days, values and findings.",
    ]
    text = "\n\n".join(blocks) + "\n"
    for value in sorted(
        dict.fromkeys(_MARKED_VALUE.findall(text)), key=_words, reverse=True
    ):
        if _words(text) >= MAX_WORDS and _words(value) > _words(SEE_DATA):
            text = text.replace(value, SEE_DATA)
    return text.replace(_VALUE_MARKER, "")


def _words(text: str) -> int:
    """Count words by whitespace splitting and by regex matching, and return the larger count."""
    return max(
        len(text.replace(_VALUE_MARKER, "").split()), len(re.findall(r"\w+", text))
    )


def _customer_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders by customer ID; ``known`` is true if the customer exists and null otherwise."""
    totals = orders.groupBy("customer_id").agg(
        F.sum("total_amount").alias("lifetime_spend"),
        F.count("*").alias("orders"),
        F.min("order_id").alias("first_order"),
        F.max("order_id").alias("last_order"),
    )
    return totals.join(
        customers.select("customer_id", "full_name", lit(True).alias("known")),
        "customer_id",
        "left",
    )


def _summarise_findings(findings_df: DataFrame, key_column: str) -> DataFrame:
    return findings_df.agg(F.count("*"), F.min(key_column), F.max(key_column))


def _quality_views(facts: ReportFacts) -> list[tuple[str, str, Finding]]:
    """Return the heading, message template (taking a count and examples) and finding for each quality view."""
    return [
        (
            "Duplicate customers",
            "Emails held by several customers: **{:,}**, including {}.",
            facts.duplicate_emails,
        ),
        (
            "Orphaned orders",
            "Orders without a customer: **{:,}**, including {}.",
            facts.orphaned_orders,
        ),
        (
            "Invalid order items",
            "Lines without a positive quantity or price: **{:,}**, on orders including {}.",
            facts.invalid_lines,
        ),
        (
            "Unknown order status",
            "Orders with an unrecognised status: **{:,}**, including {}.",
            facts.unknown_statuses,
        ),
    ]


def _render_summary(facts: ReportFacts) -> str:
    totals = facts.headline
    counts = [finding.count for _, _, finding in _quality_views(facts) if finding.count]
    dq_summary = "All four quality checks are clean."
    if counts:
        dq_summary = f"⚠️ Quality findings number **{sum(counts):,}**, from {len(counts)} of the four checks."
    if not totals.orders_count:
        return f"No orders have been loaded. {dq_summary}"
    return (
        f"From {totals.first_day} to {totals.last_day}, **{totals.orders_count:,}** orders on "
        f"{totals.days_with_orders:,} days brought in **{_format_money(totals.total_revenue)}**. "
        f"Amounts cover every status and add currencies without conversion. {dq_summary}"
    )


def _render_key_metrics(facts: ReportFacts) -> Iterable[str]:
    yield f"### Daily trends: latest {len(facts.recent_days)} of {facts.headline.days_with_orders:,} trading days"
    yield _render_table(
        ["Day", "Orders", "Revenue", "Average"],
        [
            (
                str(day.date),
                f"{day.orders_count:,}",
                _format_money(day.total_revenue),
                _format_money(day.average_order_value),
            )
            for day in facts.recent_days
        ],
    )
    if best_day := facts.best_day:
        avg_daily_orders = facts.headline.orders_count / facts.headline.days_with_orders
        weeks = facts.last_weeks
        yield (
            f"A trading day averages {avg_daily_orders:,.1f} orders. "
            f"The best was {best_day.date}, with {best_day.orders_count:,} worth {_format_money(best_day.total_revenue)}. "
            f"The last seven days had {weeks.last_orders:,} worth {_format_money(weeks.last_revenue)}, "
            f"against {weeks.previous_orders:,} worth {_format_money(weeks.previous_revenue)} in the seven before."
        )
    yield "### Top customers"
    yield _render_table(
        ["Customer", "Name", "Lifetime spend"],
        [
            (
                str(c.customer_id),
                _format_label(c.full_name),
                _format_money(c.lifetime_spend),
            )
            for c in facts.top_customers
        ],
    )
    yield "### Top SKUs"
    yield _render_table(
        ["SKU", "Revenue", "Units"],
        [
            (_format_label(s.sku), _format_money(s.total_revenue), f"{s.units_sold:,}")
            for s in facts.top_skus
        ],
    )


def _render_quality_findings(facts: ReportFacts) -> Iterable[str]:
    for heading, template, finding in _quality_views(facts):
        yield f"### {heading}"
        yield (
            "⚠️ " + template.format(finding.count, finding.examples)
            if finding.count
            else "None found."
        )


def _render_observations(facts: ReportFacts) -> Iterable[str]:
    if facts.customer_share is not None:
        yield f"The top two customers hold **{facts.customer_share:.1%}** of all customer spend."
    if facts.sku_share is not None and facts.top_skus:
        yield f"{_format_label(facts.top_skus[0].sku)} alone earns **{facts.sku_share:.1%}** of line revenue."
    recommendations = (
        (
            "Days without orders or revenue",
            facts.silent_days,
            "Check whether their ingestion failed.",
        ),
        (
            "SKUs that earned nothing",
            facts.worthless_skus,
            "Review their prices and quantities.",
        ),
        (
            "Customers without an email",
            facts.missing_emails,
            "They cannot be contacted until it is filled in.",
        ),
    )
    for subject, finding, action in recommendations:
        if finding.count:
            yield f"{subject}: **{finding.count:,}**, including {finding.examples}. {action}"


def _render_table(columns: Sequence[str], rows: Sequence[Sequence[str]]) -> str:
    if not rows:
        return "Nothing to show."
    return "\n".join([*header_lines(columns), *map(CELL_SEPARATOR.join, rows)])


def _format_money(amount: Decimal) -> str:
    return f"{amount:,.2f}"


def _format_label(value: object) -> str:
    """Format a data value for display: collapse whitespace, escape Markdown and wrap it in value markers."""
    text = " ".join(str(value).split()) if value is not None else "NULL"
    return _VALUE_MARKER + re.sub(r"([\\`*_\[\]<>|])", r"\\\1", text) + _VALUE_MARKER
