"""Jobs and reports: the article feed, corpus reports, topic reports, grade jobs."""
