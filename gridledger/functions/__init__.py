"""Column expressions: JSON access and casts, file names, calendar helpers."""

from gridledger.functions.variant import (
    as_amount, as_date, as_string, field, json_path, only_document, parse_document,
)
from gridledger.functions.names import base_name, page_file_name, parse_page_file_name, stage_name
from gridledger.functions.dates import month_of, prior_day
