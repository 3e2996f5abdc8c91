"""Price history, and valuation of holdings and companies at those prices."""
