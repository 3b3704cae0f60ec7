"""DuckDB reference SQL that the tests use to verify each text query's results."""

TEXT_WORD_COUNTS = r"""
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\v\f\r]+')) AS word FROM documents)
    GROUP BY word
"""
