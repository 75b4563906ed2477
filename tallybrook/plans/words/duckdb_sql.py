"""DuckDB reference queries for the word count jobs."""

LINE_WORDS = """
    SELECT seq, generate_subscripts(pieces, 1) AS word_no, unnest(pieces) AS word
    FROM (SELECT seq, string_split(rtrim(line, ' '), ' ') AS pieces
          FROM socket_lines WHERE line = '' OR rtrim(line, ' ') <> '')
"""

WORD_TOTALS = f"SELECT word, count(*) AS total FROM ({LINE_WORDS}) GROUP BY word"

RUNNING_WORD_TOTALS = f"""
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY seq, word_no) AS total FROM ({LINE_WORDS})
"""

WORDS_PER_TOTAL = f"SELECT total, count(*) AS words FROM ({WORD_TOTALS}) GROUP BY total"

DOCUMENT_WORD_TOTALS = """
    WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents)
    SELECT word, count(*) AS total
    FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
          FROM lines WHERE line = '' OR rtrim(line, ' ') <> '')
    GROUP BY word
"""

DAILY_TOP_WORDS = """
    WITH words AS (SELECT CAST(arrived_at AS DATE) AS arrival_day, unnest(string_split(line, ' ')) AS word
                   FROM socket_lines)
    SELECT arrival_day,
           CAST(row_number() OVER (PARTITION BY arrival_day ORDER BY count(*) DESC, word) AS INT) AS place,
           word, count(*) AS total
    FROM words WHERE word <> '' GROUP BY arrival_day, word QUALIFY place <= 10
"""
