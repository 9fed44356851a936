WITH split AS (
    SELECT row_no, string_split(trim({trim line_text}, '"'), chr(9)) AS f
    FROM raw_campaign_lines
    WHERE row_no > (SELECT min(row_no) FROM raw_campaign_lines)
), parsed AS (
    SELECT row_no, {trimmed f[2]} AS campaign_id, {trimmed f[3]} AS campaign_name,
           {trimmed {squeeze regexp_replace(f[4], '["'']', '', 'g')}} AS campaign_description,
           {first_int f[5]} AS discount_pct
    FROM split
    WHERE len(f) >= 5
)
SELECT *, campaign_id IS NULL OR campaign_name IS NULL AS is_issue
FROM parsed
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY row_no DESC) = 1
