SELECT * EXCLUDE is_open REPLACE (if(is_open, 'succeeded', payment_status) AS payment_status,
                                  if(is_open, TIMESTAMP '2025-01-01', paid_at) AS paid_at)
FROM (SELECT *, payment_method = 'bank_transfer' AND payment_status = 'pending' AND paid_at IS NULL AS is_open
      FROM raw_payments)
