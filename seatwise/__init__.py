"""seatwise: workforce and seat-occupancy warehouse jobs on Spark.

Raw roster, allocation, contractor and request extracts are staged into
conformed silver tables, modelled into Type 1 and Type 2 dimensions, an
occupancy bridge and an event fact, maintained from change and entity
requests, checked by data-quality rules and reported as seat measures.
"""

__version__ = "0.1.0"
