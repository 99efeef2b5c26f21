SELECT log_dt, user_id, coalesce(sum(pay_amt), 0) AS pay_amt, count(*) AS trans_amt
FROM payment_log WHERE project_id IN (10, 20, 30)
GROUP BY ALL
