"""closebook: period-end financial close analytics on Spark.

From a general-ledger journal, a chart of accounts and a customer invoice list,
closebook computes the month-end close reports (profit and loss by period, trial
balance, cost- and profit-centre breakdowns, receivables ageing and collection
scorecards, document-type mix, headline KPIs), keeps them current from
replicated change feeds and streams, and publishes them as CSV data products.

Every report is a composable ``DataFrame -> DataFrame`` function built from
built-in Spark SQL expressions, so Catalyst plans it and the same code runs on
a laptop or a cluster.
"""

__version__ = "0.5.0"
