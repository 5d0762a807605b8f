"""Rating statistics, collaborative filtering and movie recommendations on Spark."""
