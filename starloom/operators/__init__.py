"""Table-level building blocks shared by the jobs in :mod:`starloom.plans`."""
