-- Each level judged by every rule in force.
SELECT * FROM {started_rule_rows} WHERE report_hour < coalesce(effective_to, 'infinity')
