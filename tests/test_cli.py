"""Tests for the CLI, run against the test Spark session."""

import json

from orderloom.cli import available_queries, main
from tests.sample_delivery import write_delivery


def test_cli_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args):
        exit_code = main(
            ["--database", "from_cli", "--location", str(tmp_path / "db"), *args],
            spark.newSession(),
        )
        return exit_code, capsys.readouterr().out

    delivery = write_delivery(tmp_path)
    load_args = [
        "load-files",
        "--customers",
        delivery.customers,
        "--orders",
        delivery.orders,
        "--order-items",
        delivery.order_items,
    ]
    assert run_cli("reset") == (0, '{"status": "ok"}\n')
    exit_code, stdout = run_cli(*load_args)
    assert (exit_code, json.loads(stdout)["orders_loaded"]) == (0, 7)
    assert run_cli(*load_args)[0] == 1
    run_cli("create-views")
    assert (
        "512.00"
        in run_cli("sql", "SELECT max(lifetime_spend) FROM vw_top_customers")[1]
    )
    assert json.loads(run_cli("report")[1])["report_path"].endswith("db/report.md")
    assert "**589.01**" in (tmp_path / "db" / "report.md").read_text(encoding="utf-8")

    write_statements = [
        "INSERT INTO orders TABLE orders",
        "DROP TABLE orders",
        "FROM orders INSERT INTO orders SELECT *",
    ]
    assert [run_cli("sql", statement)[0] for statement in write_statements] == [1, 1, 1]
    assert "customer_id" in run_cli("sql", "DESCRIBE customers")[1]
    assert (
        "primary_key" in run_cli("insert", "customers", "SELECT 62 AS customer_id")[1]
    )
    assert (
        run_cli("update", "orders", "--set", "status", "'lost'", "--where", "true")[0]
        == 1
    )
    assert run_cli("delete", "customers", "--where", "customer_id = 62")[0] == 0
    count_query = (
        "SELECT (SELECT count(*) FROM orders) || ' and ' || count(*) FROM order_items; "
    )
    assert "5 and 4" in run_cli("sql", count_query)[1]


def test_saves_query_result_as_parquet(spark, odd_dir, tmp_path):
    assert (
        main(
            ["--save", str(tmp_path / "out"), "query", "dq_orphaned_orders", odd_dir],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in available_queries().values())
