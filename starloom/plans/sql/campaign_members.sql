SELECT campaign_id, campaign_name, campaign_description, discount_pct
FROM clean_campaigns
WHERE NOT is_issue AND campaign_id NOT IN ('UNKNOWN', 'N/A')
UNION ALL SELECT 'UNKNOWN', 'Unknown Campaign', 'Campaign not yet defined', NULL
UNION ALL SELECT 'N/A', 'Not Applicable', 'No campaign applied', 0
