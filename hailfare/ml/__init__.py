"""Statistical and predictive models of trips and demand."""
