"""Models trained on the loaded rentals: late returns, film recommendations, customer segments and store demand."""
