"""Dashboard metrics and analyses of sales, customers, sellers, payments and delivery.

An `orders` argument is either the order fact table or `Warehouse.orders()` with the joins the function specifies.
"""
