"""The demand dashboard: purchasing activity, buyers and prices by product segment."""
