"""Finance analytics: rate card costs, revenue, pricing and customer contracts."""
