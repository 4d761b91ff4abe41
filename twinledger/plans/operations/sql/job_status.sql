select * exclude (stage) from job_counts where stage = 'jobs'
