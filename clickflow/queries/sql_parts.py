"""Pieces of the SQL statements, stating query results, that several queries share.

They are plain SQL text over views named after the tables; each query's
module combines them into a top-level ``*_SQL`` constant.
"""

DENSE = [f"f{i}" for i in range(1, 14)]
SPARSE = [f"f{i}" for i in range(14, 40)]
RAW = [f"_c{i}" for i in range(40)]

DENSE_LIST = ", ".join(DENSE)
SPARSE_LIST = ", ".join(SPARSE)
IDX_LIST = ", ".join(f"{c}_idx" for c in SPARSE)


def count_sql(c: str) -> str:
    """A count field as int: ASCII-space trimmed ``-?[0-9]+`` within range."""
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), '-?[0-9]+') "
            f"THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END")


def hex_sql(c: str) -> str:
    """A token field as bigint: 1 to 16 hex digits within range."""
    return (f"CASE WHEN regexp_full_match({c}, '[0-9a-fA-F]{{1,16}}') "
            f"THEN TRY_CAST('0x' || {c} AS BIGINT) END")


def parsed_select(source: str) -> str:
    """SQL typing the positional strings of ``source`` (a repacked log)."""
    cols = [f"(DATE '2023-01-01' + TRY_CAST(day AS INTEGER)) AS date",
            f"{count_sql('_c0')} AS label"]
    cols += [f"{count_sql(f'_c{i}')} AS f{i}" for i in range(1, 14)]
    cols += [f"{hex_sql(f'_c{i}')} AS f{i}" for i in range(14, 40)]
    return f"SELECT {', '.join(cols)} FROM ({source})"


def repacked_select(lines: str) -> str:
    """SQL splitting landed lines of ``lines`` into positional fields."""
    fields = ", ".join(f"NULLIF(f[{i + 1}], '') AS _c{i}" for i in range(40))
    return rf"""
    SELECT {fields}, day FROM (
        SELECT string_split(t, chr(9)) AS f, day FROM (
            SELECT regexp_replace(line, '\r$', '') AS t, day FROM ({lines}))
        WHERE t <> '')"""


def long_keys_sql(source: str = "typed_log") -> str:
    """Every non-NULL categorical key of ``source`` in long form (feature, key)."""
    return f"""
    SELECT feature, key FROM (
        UNPIVOT (SELECT {SPARSE_LIST} FROM ({source}))
        ON {SPARSE_LIST} INTO NAME feature VALUE key)
    WHERE key IS NOT NULL"""


def fresh_dictionary_sql(source: str = "typed_log") -> str:
    """The full dictionary of ``source``, ranked by frequency desc, key asc."""
    return f"""
    WITH counts AS (
        SELECT feature, key, count(*)::BIGINT AS frequency
        FROM ({long_keys_sql(source)}) GROUP BY feature, key)
    SELECT feature, key::BIGINT AS key, frequency,
        CAST(row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, key)
             AS INTEGER) AS frequency_rank,
        frequency::DOUBLE / sum(frequency) OVER (PARTITION BY feature)::DOUBLE
            AS frequency_share_pct,
        sum(frequency) OVER (PARTITION BY feature ORDER BY frequency DESC, key
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE
            / sum(frequency) OVER (PARTITION BY feature)::DOUBLE
            AS frequency_cumsum_share_pct
    FROM counts"""


def kept_fresh_sql(source: str = "typed_log") -> str:
    """Kept keys of ``source``'s dictionary at rank 100,000 and coverage 0.95."""
    return f"""
    SELECT feature, key, frequency_rank FROM ({fresh_dictionary_sql(source)})
    WHERE frequency_rank <= 100000 AND frequency_cumsum_share_pct <= 0.95"""


FRESH_DICTIONARY_SQL = fresh_dictionary_sql()
KEPT_FRESH_SQL = kept_fresh_sql()


def encoded_select(source: str, kept: str) -> str:
    """SQL encoding every row of ``source`` with the kept keys of ``kept``.

    0 for a NULL key, rank + 1 for a kept key, 1 otherwise.
    """
    joins = "\n".join(
        f"    LEFT JOIN (SELECT key, frequency_rank FROM kept WHERE feature = '{c}') k_{c}"
        f" ON t.{c} = k_{c}.key" for c in SPARSE)
    idx = ",\n        ".join(
        f"CAST(CASE WHEN t.{c} IS NULL THEN 0 ELSE coalesce(k_{c}.frequency_rank + 1, 1)"
        f" END AS INTEGER) AS {c}_idx" for c in SPARSE)
    return f"""
    WITH kept AS ({kept})
    SELECT t.date, t.label, {", ".join("t." + c for c in DENSE)},
        {idx}
    FROM ({source}) t
{joins}"""
