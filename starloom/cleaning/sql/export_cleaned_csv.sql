SELECT feed, clean_rows, issue_rows FROM feed_quality_metrics
