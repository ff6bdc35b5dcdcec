"""Models trained on the data lake, using MLlib or joins and aggregations.

Predictive models take a cutoff date and train only on data before it, so they can be backtested
against later outcomes.
"""
