"""Generate the Markdown data document and the business report from the views."""
