WITH asked AS (
    SELECT unnest((SELECT list(DISTINCT rule_set) FROM segment_rules)) AS rule_set,
           customer_id, r_score, f_score, m_score
    FROM ${customers/customer_rfm}
)
SELECT asked.*, rule_id, coalesce(segment, 'Others') AS segment
FROM asked
LEFT JOIN segment_rules AS rules
    ON rules.rule_set = asked.rule_set
    AND r_score BETWEEN coalesce(r_min, 1) AND coalesce(r_max, 5)
    AND f_score BETWEEN coalesce(f_min, 1) AND coalesce(f_max, 5)
    AND m_score BETWEEN coalesce(m_min, 1) AND coalesce(m_max, 5)
QUALIFY row_number() OVER (PARTITION BY asked.rule_set, customer_id ORDER BY priority, rule_id) = 1
