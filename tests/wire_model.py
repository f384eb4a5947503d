"""Pure-Python, per-message reference parser for the wire formats, used to test the Spark parser."""

from __future__ import annotations

import json
import math
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.support import EPOCH


def _reject_json_constant(constant):
    raise ValueError(constant)


def json_object(value):
    """Parse text or bytes as a strict JSON object, or return ``None`` if it is not one."""
    try:
        text = value.decode() if isinstance(value, bytes) else value
        parsed = json.loads(
            text,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=_reject_json_constant,
        )
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_timestamp(message, micros_per_unit=1_000_000):
    """Return the message timestamp, or ``None`` if it is missing or invalid."""
    raw_ts = (message or {}).get("timestamp")
    if not isinstance(raw_ts, Decimal):
        return None
    try:
        micros = int((raw_ts * micros_per_unit).to_integral_value(ROUND_HALF_UP))
        return EPOCH + timedelta(microseconds=micros)
    except OverflowError:
        return None


def parse_price(value):
    """Return the price as a finite float, or ``None`` if it is invalid."""
    is_numeric_text = isinstance(value, str) and set(value) <= set(" +-.0123456789eE")
    try:
        price = (
            float(value) if is_numeric_text or isinstance(value, Decimal) else math.nan
        )
    except ValueError:
        return None
    return price + 0.0 if math.isfinite(price) else None


def drop_timestamp(message):
    return {key: value for key, value in message.items() if key != "timestamp"}


def stored_ticks(value):
    """Parse a flat message into ``(name, price, ts)`` rows as stored in the tick table."""
    message = json_object(value)
    parsed_ts = parse_timestamp(message)
    if parsed_ts is None:
        return []
    ts = parsed_ts.replace(microsecond=parsed_ts.microsecond // 1000 * 1000)
    prices = {
        name: parse_price(price) for name, price in drop_timestamp(message).items()
    }
    return [(name, price, ts) for name, price in prices.items() if price is not None]
