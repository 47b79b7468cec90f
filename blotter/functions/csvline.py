"""Split CSV lines held in a string column, honouring double quotes.

A field that starts with a double quote is quoted: the surrounding quotes are
removed and each doubled quote inside becomes one; an unclosed quote runs to
the end of the line. Commas inside quotes do not split. Fields are not
trimmed, and an empty field is empty text.

One ``regexp_extract_all`` pass over the line cuts it into raw tokens; a
``transform`` then unquotes each token, looking only at that token. A comma
is put in front of the line so that every token match starts with a comma
and no match is ever empty. Everything runs as JVM built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.values import col

# A token: a comma, then either a quoted field (opening quote, any non-quote
# or doubled quote, an optional closing quote, then any text up to the next
# comma, kept as is) or a plain field (anything up to the next comma).
# Possessive repetition keeps the match from using the stack, however long a
# field is.
_TOKEN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
# Parts of a quoted token: the body between the quotes, and the text after.
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'


def _unquote(token: Column) -> Column:
    body = F.regexp_extract(token, _QUOTED, 1)
    tail = F.regexp_extract(token, _QUOTED, 2)
    return F.when(F.startswith(token, F.lit('"')), F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)).otherwise(token)


def split_csv_line(line: str | Column) -> Column:
    """``array<string>`` of the fields of a CSV line; NULL for a NULL line."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), col(line)), F.lit(_TOKEN), 1)
    return F.transform(tokens, _unquote)


def with_fields(df: DataFrame, line: str = "line", name: str = "fields") -> DataFrame:
    """``df`` with the split fields of ``line`` as column ``name``, computed
    once per row.

    The split is produced by a generator (one element per row), so filters
    and projections on the fields read the generated column instead of the
    optimizer copying the split expression into each of them.
    """
    return df.withColumn(name, F.explode(F.array(split_csv_line(line))))
