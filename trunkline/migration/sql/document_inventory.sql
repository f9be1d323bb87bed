SELECT source, lang, count(*) AS document_count, count(*) FILTER (text IS NULL) AS missing_texts,
       count(DISTINCT text) AS distinct_texts,
       document_count - missing_texts - distinct_texts AS duplicate_documents,
       coalesce(sum(length(text)), 0)::BIGINT AS total_characters
FROM documents
GROUP BY source, lang
