"""``DataFrame -> DataFrame`` building blocks of the weekly forecasting job."""
