"""DataFrame operators shared by models, reports and jobs."""
