"""Domain jobs: each module builds lazy DataFrame plans for one business area."""
