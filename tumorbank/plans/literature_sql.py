"""DuckDB statements stating what the literature jobs return."""

from __future__ import annotations

# Every document split on ". " into sentences; a sentence starts two characters after the previous one ends.
SENTENCE_OFFSETS_SQL = """
WITH parts AS (SELECT doc_id, string_split(text, '. ') AS sentences FROM documents WHERE text IS NOT NULL),
rows_ AS (SELECT doc_id, unnest(sentences) AS sentence, unnest(range(0, len(sentences))) AS sentence_index
          FROM parts)
SELECT doc_id, sentence_index,
       CAST(coalesce(sum(length(sentence) + 2) OVER (PARTITION BY doc_id ORDER BY sentence_index
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS start,
       CAST(coalesce(sum(length(sentence) + 2) OVER (PARTITION BY doc_id ORDER BY sentence_index
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + length(sentence) AS INTEGER) AS "end",
       sentence
FROM rows_"""
