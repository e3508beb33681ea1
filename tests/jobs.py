"""Look up a job of the plans package by name."""

from tabprep.plans import churn, churn_models, customers, documents, games, marketplace, quarantine, reporting, retention, venues
from tabprep.streaming import mart_refresh

MODULES = (marketplace, games, churn, venues, documents, mart_refresh, churn_models,
           customers, quarantine, reporting, retention)


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
