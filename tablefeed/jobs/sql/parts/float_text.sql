-- A floating-point number as the JVM spells it.
lambda x: CASE
    WHEN isnan(x) THEN '"NaN"'
    WHEN isinf(x) THEN if(x > 0, '"Infinity"', '"-Infinity"')
    WHEN x = 0 OR abs(x) >= 0.001 AND abs(x) < 1e7 THEN x::VARCHAR
    ELSE if(x < 0, '-', '')
        || regexp_replace(
            regexp_replace(trim(regexp_replace(x::VARCHAR, 'e.*|[-.]', '', 'g'), '0'), '^(.)$', '\10'), '^(.)', '\1.'
        )
        || 'E' || floor(log10(abs(x::VARCHAR::DOUBLE)))::INTEGER
END
