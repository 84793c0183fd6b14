"""larder: production costing and workforce reporting for a meat plant, on Spark.

The library reads the plant's eight snapshot tables (employees, departments,
ingredients, recipes, ingredients_in_recipes, shifts, production,
workers_on_shifts) and three change feeds (production_changes,
assignment_changes, price_updates) and computes bill-of-materials costs,
exact per-shift costs, integrity reports, delete propagation, staffing and
production reports and seeded synthetic data, all as DataFrame plans.

Layout:
    sources/    reading and writing tables (Parquet, JDBC, literal rows)
    functions/  column expressions shared by the operators
    operators/  DataFrame -> DataFrame building blocks (costing, reports, ...)
    plans/      whole jobs taking (spark, path): read, compute, write
    streaming/  Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
