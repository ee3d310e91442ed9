"""Test date parsing with an ordered list of formats."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from buyerlens.functions.parsing import (
    EXTENDED_DATE_FORMATS,
    date_format_to_regex,
    match_date_format,
    parse_date,
)
from buyerlens.support.bounded import create_local_dataframe

MARCH_9 = date(1984, 3, 9)
EXPECTED_PARSES = {
    " 1984-3-9\t": (MARCH_9, 1),
    "03/04/1990": (date(1990, 3, 4), 2),
    "3-9-1984": (MARCH_9, 3),
    "27/06/1969": (date(1969, 6, 27), 4),
    "29-2-2000": (date(2000, 2, 29), 5),
    "0001/1/01": (date(1, 1, 1), 6),
    "19840309": (MARCH_9, 7),
    "mARCH 9, 1984": (MARCH_9, 8),
    "09 Mar 1984": (MARCH_9, 9),
    "1984-03-09T23:59:59": (MARCH_9, 10),
    "1984-3-9 14:05:00": (MARCH_9, 10),
} | dict.fromkeys(
    [
        None,
        "",
        "02/30/1981",
        "0000-01-01",
        "3/9-1984",
        "9 Marc 1984",
        "1984-03-09 24:00:00",
        "١٩٨٤-3-9",
    ]
)


def test_uses_first_format_that_yields_valid_date(spark):
    text = col("text")
    parsed_cols = (
        match_date_format(text, EXTENDED_DATE_FORMATS),
        parse_date(text, EXTENDED_DATE_FORMATS),
        parse_date(text),
    )
    rows = (
        create_local_dataframe(
            spark, [(value,) for value in EXPECTED_PARSES], "text string"
        )
        .select(text, *parsed_cols)
        .collect()
    )
    for value, format_match, extended_date, default_date in rows:
        expected_date, format_no = EXPECTED_PARSES[value] or (None, 0)
        assert (format_match, extended_date, default_date) == (
            EXPECTED_PARSES[value],
            expected_date,
            expected_date if format_no <= 3 else None,
        )


@pytest.mark.parametrize(
    "form", ["{day}.{month}", "{year}{mm}{month}{dd}", "{year}-{week}-{day}"]
)
def test_invalid_format_raises(form):
    with pytest.raises(ValueError, match="date form"):
        date_format_to_regex(form)
