"""Jobs: table specs, the silver cleaning jobs, the department mart, quality
reports, integrity checks, workload summaries and the full refresh."""
