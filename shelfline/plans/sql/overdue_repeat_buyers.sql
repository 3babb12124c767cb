-- Repeat buyers whose days since the last purchase exceed their mean repurchase gap.
SELECT phone, frequency, recency, span, repurchase_period_mean, last_date,
       recency - repurchase_period_mean AS overdue_days
FROM {{rfm_features}} r
WHERE frequency >= 2 AND recency * (frequency - 1) > span
