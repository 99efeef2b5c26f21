SELECT c.user_id, is_churned, login_last_dt,
    count(p.user_id) AS payment_count, coalesce(sum(pay_amt), 0) AS donate_total
FROM {{label_cohort}} c
LEFT JOIN payment_log p ON p.user_id = c.user_id AND project_id IN (10, 20, 30) AND log_dt <= login_last_dt
GROUP BY ALL
