"""Reports on customer repayment behaviour."""
