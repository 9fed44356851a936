SELECT row_no, f[2] AS campaign_id, f[3] AS campaign_name,
       {trim {squeeze regexp_replace(f[4], '["'']', '', 'g')}} AS campaign_description,
       TRY_CAST(regexp_extract(f[5], '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS discount_pct,
       f[2] || '-1' AS campaign_key,
       discount_pct IS NULL AS is_issue
FROM (SELECT row_no, string_split(line_text, chr(9)) AS f FROM raw_campaign_lines)
WHERE contains(f[2], 'CAMPAIGN')
QUALIFY row_number() OVER (PARTITION BY f[2] ORDER BY row_no DESC) = 1
