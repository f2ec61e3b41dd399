-- uses: readable_extracts
WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM stripped_extracts)
    ON COLUMNS(*) INTO NAME column_name VALUE filled_values
), readable AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM readable_extracts)
    ON COLUMNS(*) INTO NAME column_name VALUE valid_values
)
SELECT column_name,
       (SELECT count(*) FROM flight_extracts) - filled_values AS blank_values,
       filled_values - valid_values AS unreadable_values,
       valid_values
FROM filled JOIN readable USING (column_name)
