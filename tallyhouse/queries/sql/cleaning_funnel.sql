SELECT
    step_no, reason, count(line_no) AS removed,
    ((SELECT count(*) FROM raw_headers) - sum(count(line_no)) OVER (ORDER BY step_no))::BIGINT AS remaining
FROM unnest(['missing_id', 'no_detail', 'duplicate', 'missing_value', 'bad_status', 'bad_type', 'not_positive'])
    WITH ORDINALITY AS steps (reason, step_no)
LEFT JOIN $quarantine_removed_rows USING (reason)
GROUP BY step_no, reason
