-- Purchase price of items bought in US dollars.
SELECT sku, purchase_price FROM products WHERE trim(purchase_currency) = 'USD'
