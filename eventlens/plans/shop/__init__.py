"""Shop event analytics: item views, add-to-cart events and purchases."""
