"""Restaurant operations: integrity checks, lookups, changes, joins and reports.

Every job takes the Spark session and the folder holding the restaurant
tables (``diners``, ``staff``, ``menu_products``, ``menu_details``,
``restaurant_orders``, ``order_updates``) and returns a DataFrame.
"""
