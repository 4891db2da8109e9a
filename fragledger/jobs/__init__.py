"""Jobs that publish messages, maintain the serving tables and refresh reports."""
