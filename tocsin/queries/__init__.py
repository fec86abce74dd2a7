"""The jobs and reports over the tables of `tocsin.logs`.

A query is a function of a session and a data folder that returns a DataFrame. Behind each
streaming query stands a `..._job` function, whose job can also be run live with `JobRunner`.
"""
