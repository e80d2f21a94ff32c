-- Per cohort: sorted sources, sorted negated predicates and the number of distinct rules.
SELECT c.disease_id, r.disease_name,
       list_sort(list_distinct(list(CASE c.rule_type WHEN 0 THEN 'mr_visits' WHEN 1 THEN 'mr_diagnoses'
                                    WHEN 2 THEN 'mr_procedures' END))) AS sources,
       list_sort(list_distinct(list('not (' || c.rule_expression || ')'))) AS negated_rules,
       count(DISTINCT CAST(c.rule_type AS VARCHAR) || chr(1) || c.rule_expression) AS rule_count
FROM disease_custom_rules c
JOIN disease_rules r ON r.disease_id = c.disease_id
WHERE c.disease_id <> -1
GROUP BY c.disease_id, r.disease_name
