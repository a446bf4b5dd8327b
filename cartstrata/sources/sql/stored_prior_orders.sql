SELECT * FROM basket_orders WHERE eval_set = 'prior'
