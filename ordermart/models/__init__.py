"""The 23 warehouse models: nine staging views, six intermediate views and eight materialized marts."""
