"""Message templates for all text shown to students and advisors."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

# Icons and templates for notifications and report messages.
PASS_ICON = "✅"
FAIL_ICON = "❌"
RESULT_TITLE = "{icon} Result: {pass_fail} — {total}/100"
RESULT_BODY = (
    "Student {student}: total_score={total}, grade={grade}, result={pass_fail}."
)
ALERT_TITLE = "⚠️ At-Risk Alert — Student {student}"
ALERT_BODY = "Student {student} is {level} risk. Total score: {total}. Please contact for support."
STATEMENT = "{icon} {verdict} with {total}/100"
REPORT_CARD = "{icon} {verdict} — {total}/100"


def render(template: str, **values: Column) -> Column:
    """Render a template with column values; return null if any referenced value is null."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if field_name:
            parts.append(values[field_name])
    return concat(*parts)


def render_result(template: str, pass_fail: Column, **values: Column) -> Column:
    """Render a template, choosing the icon and verdict by whether ``pass_fail`` is ``PASS``."""
    passed = pass_fail == "PASS"
    return render(
        template,
        icon=when(passed, PASS_ICON).otherwise(FAIL_ICON),
        verdict=when(passed, "PASSED").otherwise("FAILED"),
        pass_fail=pass_fail,
        **values,
    )
