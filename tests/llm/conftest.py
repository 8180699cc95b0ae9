import os
import sys

# The pipeline lies at the top of the repository.
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
