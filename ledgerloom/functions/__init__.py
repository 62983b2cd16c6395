"""Column expressions. All use built-in Spark functions rather than Python UDFs, so rows stay in the JVM."""

from ledgerloom.functions.columns import fully_matches, is_unreadable
from ledgerloom.functions.dates import (
    ISO_DATE,
    ISO_DATETIME,
    US_DATE,
    US_DATETIME,
    age_days,
    datetime_text,
    parse_us_datetime,
    reporting_window,
    route_by_weekday,
    serial_to_timestamp,
    time_of_day,
    try_datetime,
    try_us_date,
    us_date_text,
    week_ending,
)
from ledgerloom.functions.delimited import csv_fields, csv_line, csv_records, utf8_text
from ledgerloom.functions.links import percent_encode, report_name, view_url
from ledgerloom.functions.markup import (
    HtmlList,
    HtmlTable,
    escape_markup,
    html_image_link,
    html_link,
)
from ledgerloom.functions.numbers import (
    MONEY,
    MONEY_TOTAL,
    amount_or_zero,
    is_loose_number,
    lenient_amount,
    lenient_float,
    lenient_int,
    money_sum,
    money_sum_if,
    parse_amount,
    round_money,
    try_amount,
    try_whole_number,
)
from ledgerloom.functions.text import (
    alpha_slug,
    code_as_text,
    concat_text,
    escalation_tier,
    file_format_key,
    first_token,
    full_name,
    name_key,
    null_if_empty,
    replace_literals,
    scrub_control_chars,
    space_signs,
    unique_file_stem,
    zero_pad,
)

__all__ = [
    "ISO_DATE",
    "ISO_DATETIME",
    "MONEY",
    "MONEY_TOTAL",
    "US_DATE",
    "US_DATETIME",
    "HtmlList",
    "HtmlTable",
    "age_days",
    "alpha_slug",
    "amount_or_zero",
    "code_as_text",
    "concat_text",
    "csv_fields",
    "csv_line",
    "csv_records",
    "datetime_text",
    "escalation_tier",
    "escape_markup",
    "file_format_key",
    "first_token",
    "full_name",
    "fully_matches",
    "html_image_link",
    "html_link",
    "is_loose_number",
    "is_unreadable",
    "lenient_amount",
    "lenient_float",
    "lenient_int",
    "money_sum",
    "money_sum_if",
    "name_key",
    "null_if_empty",
    "parse_amount",
    "parse_us_datetime",
    "percent_encode",
    "replace_literals",
    "report_name",
    "reporting_window",
    "round_money",
    "route_by_weekday",
    "scrub_control_chars",
    "serial_to_timestamp",
    "space_signs",
    "time_of_day",
    "try_amount",
    "try_datetime",
    "try_us_date",
    "try_whole_number",
    "unique_file_stem",
    "us_date_text",
    "utf8_text",
    "view_url",
    "week_ending",
    "zero_pad",
]
