"""fleetlens: Spark jobs over virtual-infrastructure inventory.

The package turns raw hypervisor exports, CMDB records and energy readings
into deduplicated inventories, cluster and host reports, service lists,
sustainability attribution and project resource totals.  Every job is a plain
DataFrame function; ``fleetlens.plans`` holds the jobs, ``fleetlens.operators``
the reusable table operators, ``fleetlens.functions`` the column rules,
``fleetlens.sources`` reading and writing, and ``fleetlens.streaming`` the
continuously running variants.
"""
