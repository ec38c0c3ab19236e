"""Spark jobs that build a data warehouse and KPIs from customer reviews of bank branches."""
