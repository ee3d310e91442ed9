"""Normalising the text cells of a feed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    expr,
    initcap,
    lit,
    regexp_replace,
    replace,
    trim,
    upper,
    when,
)

# Cell contents that spreadsheet and pandas exports use for a missing value. They match exactly, untrimmed.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
_NULL_TOKENS_SQL = ", ".join(f"'{token}'" for token in NULL_TOKENS)

# The characters that have Unicode's White_Space property.
WHITESPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# An underscore in the text is itself followed by this, so it is never mistaken for the mark.
_WORD_BOUNDARY_MARKER = "_ "
_TITLE_CASE_PATTERN = r"\A[A-Z][a-z]*+(?:[ -][A-Z][a-z]*+)*+\z"
_LETTERS_AND_SPACES_PATTERN = r"\A[\p{L} ]*+\z"


def is_null_token(column_name: str) -> Column:
    """Whether the named column holds one of the null tokens."""
    return expr(f"string(`{column_name}`) IN ({_NULL_TOKENS_SQL})")


def nullify_tokens(column_name: str) -> Column:
    """The named column as text, with null in place of a null token."""
    return expr(
        f"CASE WHEN string(`{column_name}`) NOT IN ({_NULL_TOKENS_SQL}) THEN string(`{column_name}`) END"
    )


def strip(text: Column) -> Column:
    """Remove surrounding white space of any kind; ``trim`` alone leaves tabs and no-break spaces."""
    return btrim(text, lit(WHITESPACE))


def upper_case(text: Column) -> Column:
    """Strip and upper-case."""
    return upper(strip(text))


def title_case(text: Column) -> Column:
    """Strip, and capitalise each run of letters: ``ile-de-FRANCE`` gives ``Ile-De-France``.

    ``initcap`` only starts a word after a space, so every non-letter is lent a marked one for the duration of the call.
    Most cells are plain words and skip that work.
    """
    spaced = regexp_replace(strip(text), r"\P{L}", f"$0{_WORD_BOUNDARY_MARKER}")
    titled = replace(initcap(spaced), lit(_WORD_BOUNDARY_MARKER))
    plain = initcap(trim(text))
    return (
        when(text.rlike(_TITLE_CASE_PATTERN), text)
        .when(text.rlike(_LETTERS_AND_SPACES_PATTERN), plain)
        .otherwise(titled)
    )


def equals_ignore_case(text: Column, word: str) -> Column:
    """Whether the text is this ASCII word, in any case and padding. Cheaper than normalising it first."""
    return text.rlike(rf"(?i)\A\p{{IsWhite_Space}}*+{word}\p{{IsWhite_Space}}*+\z")


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """The names whose condition holds, sorted and separated by commas."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )
