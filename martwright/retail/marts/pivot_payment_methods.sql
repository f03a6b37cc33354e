SELECT order_id,
       sum(if(payment_method = 'credit_card', amount, 0))::BIGINT AS credit_card_amount,
       sum(if(payment_method = 'wallet', amount, 0))::BIGINT AS wallet_amount,
       sum(if(payment_method = 'bank_transfer', amount, 0))::BIGINT AS bank_transfer_amount
FROM (SELECT DISTINCT * FROM raw_payments)
GROUP BY order_id
