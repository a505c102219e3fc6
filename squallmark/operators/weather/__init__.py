"""Transform raw weather API responses into daily risk scores and reports."""
