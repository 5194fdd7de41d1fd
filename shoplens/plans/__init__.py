"""The named reports, each a function of DataFrames and parameters.

Defaults are the dates, pages and products of the shop's standard analysis
(``shoplens.plans.params``); pass other values to rerun a report for another period.
"""
