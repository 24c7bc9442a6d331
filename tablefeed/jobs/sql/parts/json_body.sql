-- The payload if it is one JSON object. DuckDB also accepts trailing commas, NaN and infinities.
CASE WHEN json_valid(payload) THEN CASE
    WHEN json_type(payload) = 'OBJECT'
        AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')
    THEN payload::JSON
END END
