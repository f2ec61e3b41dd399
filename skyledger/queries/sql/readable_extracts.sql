-- uses: stripped_extracts
-- Each extract value in its type, or null where it cannot be read. Flags are still numbers.
SELECT
    CASE WHEN NOT regexp_matches(fl_date, '^0000|/0000') THEN try_strptime(
        regexp_extract(fl_date, '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})((T|\s+)\d\d?:\d\d.*)?$', 1),
        ['%Y-%m-%d', '%m/%d/%Y']
    )::DATE END AS fl_date,
    op_unique_carrier, tail_num, origin, dest, cancellation_code,
    TRY_CAST(regexp_extract(COLUMNS('_fl_num$|_id$|(dep|arr)_time$'),
                            '^[+-]?(\d+\.?0*|\.0+)$') AS INTEGER),
    TRY_CAST(regexp_extract(COLUMNS('delay|elapsed|air_time|distance'),
                            '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(10, 2)),
    TRY_CAST(regexp_extract(COLUMNS('cancelled|diverted'),
                            '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)
FROM stripped_extracts
