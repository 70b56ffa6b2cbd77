"""Business KPIs built on the definitions in :mod:`tillhouse.plans.definitions`."""
