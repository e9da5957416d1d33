"""ledgerloom: a Spark-native load, audit, warehouse and reporting toolkit for digital-wallet data.

Source data (customers, accounts, cards, transactions and their purchase, cash-out and
transfer details) is read as DataFrames, checked against its integrity rules over whole
tables, reshaped into two dimensions and one wide month-partitioned fact, refreshed
incrementally with the newest version of each row winning, and queried for audits and
reports. Every job is a lazy DataFrame plan that Catalyst optimises; nothing is collected
to the driver except small scalar results such as a watermark or a violation count.
"""

__all__ = ["schemas"]
