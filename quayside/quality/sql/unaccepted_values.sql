WITH states AS (
    SELECT unnest(string_split('AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO', ' '))
), cells(table_name, column_name, value) AS (
    SELECT 'dim_customer', 'state', state FROM dim_customer WHERE state NOT IN (FROM states)
    UNION ALL SELECT 'dim_seller', 'seller_state', seller_state FROM dim_seller WHERE seller_state NOT IN (FROM states)
    UNION ALL SELECT 'fct_order_items', 'order_status', order_status FROM fct_order_items WHERE order_status NOT IN
        ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'unavailable', 'canceled')
    UNION ALL SELECT 'fct_order_payments', 'payment_type', payment_type FROM fct_order_payments
        WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
    UNION ALL SELECT 'fct_order_reviews', 'review_score', review_score::VARCHAR FROM fct_order_reviews
        WHERE review_score NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'dim_date', 'quarter', quarter::VARCHAR FROM dim_date WHERE quarter NOT BETWEEN 1 AND 4
    UNION ALL SELECT 'dim_date', 'day_of_week', day_of_week::VARCHAR FROM dim_date WHERE day_of_week NOT BETWEEN 1 AND 7
)
SELECT *, count(*) AS row_count FROM cells GROUP BY ALL
