"""The cleaned purchase ledger, with reports on the effects of cleaning and late-arriving data."""
