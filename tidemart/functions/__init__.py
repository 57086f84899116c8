"""Scalar column functions. Each returns a native Spark ``Column`` expression."""

from tidemart.functions.codes import decode, decode_codes
from tidemart.functions.numeric import (
    format_amount, format_percent, later_of, roi_score, safe_ratio, scale_units, severity_band,
    share_score, to_money, to_rate,
)
from tidemart.functions.text import first_present, join_array, json_list_nonempty, path_level, split_first
from tidemart.functions.time import (
    business_date, calendar_parts, day_bounds, elapsed, epoch_ms_to_local, in_period, ntz,
    parse_local, serial_to_date, serial_to_timestamp,
)
