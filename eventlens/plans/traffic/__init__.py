"""Access log analytics: top pages, top clients and late-arriving log lines."""
