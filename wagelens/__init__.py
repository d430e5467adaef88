"""wagelens: labour-market analytics on Spark.

Compares job-posting salaries with city living costs: purchasing power by city,
skill pay and demand, hiring trends, city archetypes with their explanation, a
salary model, and city recommendations for whole tables of job seekers.

Every operator takes and returns DataFrames. Requests (dashboard filters, trend
views, salary questions, job seekers) are tables keyed by ``request_id``, so a
single Spark job answers all of them at once.
"""

__version__ = "0.1.0"
